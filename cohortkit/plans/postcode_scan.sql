SELECT subjectid, CASE WHEN NOT (zipcode IS NULL OR trim(zipcode) IN ('', 'NA')) THEN trim(zipcode) END AS zip FROM postcodes
