-- Every reading with the number that it is, and the numbers before and after its first slash.
SELECT *, result_value != '.' AS measured,
       if(regexp_full_match(result_value, pattern), try_cast(result_value AS DOUBLE), NULL) AS number,
       if(regexp_full_match(pieces[1], pattern), try_cast(pieces[1] AS DOUBLE), NULL) AS systolic,
       if(regexp_full_match(pieces[2], pattern), try_cast(pieces[2] AS DOUBLE), NULL) AS diastolic
FROM (
    SELECT *, string_split(result_value, '/') AS pieces, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *' AS pattern
    FROM vital
)
