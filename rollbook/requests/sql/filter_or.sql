-- uses: demographics
SELECT sourcedId, birthDate, sex, asian, nativeHawaiianOrOtherPacificIslander
FROM demographics
WHERE asian = 'true' OR nativeHawaiianOrOtherPacificIslander = 'true' OR birthDate < '2008-01-01'
