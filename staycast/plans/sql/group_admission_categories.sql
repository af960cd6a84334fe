SELECT admission_id,
       CASE WHEN contains(race, 'ASIAN') THEN 'Asian' WHEN contains(race, 'HISPANIC') THEN 'Hispanic/Latino'
            WHEN contains(race, 'WHITE') THEN 'White' WHEN contains(race, 'BLACK') THEN 'Black'
            WHEN race IS NOT NULL THEN 'Other' END AS race,
       if(primary_language NOT IN ('English', 'Spanish', 'Chinese', 'Arabic', 'Vietnamese'),
          'Other', primary_language) AS primary_language,
       coalesce(urgency.group_name, admission_type) AS admission_type,
       coalesce(origin.group_name, admission_location) AS admission_location
FROM admission
LEFT JOIN $category_groups urgency ON urgency.column_name = 'admission_type' AND urgency.category = admission_type
LEFT JOIN $category_groups origin
       ON origin.column_name = 'admission_location' AND origin.category = admission_location
