-- uses: staff_classification
WITH posts AS (
    SELECT *, md5(school_id::VARCHAR) AS id,
           first_value(school_id) OVER (
               PARTITION BY usi ORDER BY create_date DESC NULLS FIRST, school_id
           ) AS latest_school_id
    FROM staff_classification
)
SELECT usi, latest_school_id,
       list({roleType: if(school_id = latest_school_id, 'primary', 'secondary'),
             role: classification, org: {href: '/orgs/' || id, sourcedId: id, type: 'org'}}
            ORDER BY school_id, classification NULLS FIRST) AS roles
FROM posts
GROUP BY usi, latest_school_id
