-- uses: demographics
SELECT DISTINCT sourcedId,
       len([flag FOR flag IN [americanIndianOrAlaskaNative, asian, blackOrAfricanAmerican,
                              nativeHawaiianOrOtherPacificIslander, white]
            IF flag = 'true'])::INTEGER AS races
FROM demographics
WHERE demographicRaceTwoOrMoreRaces = 'true' AND races < 2
