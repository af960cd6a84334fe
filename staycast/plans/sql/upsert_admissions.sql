WITH delivered AS (SELECT fields AS f FROM $loaded_records WHERE target_table = 'admission')
SELECT *, 'kept' AS outcome FROM admission WHERE admission_id NOT IN (SELECT f[1] FROM delivered)
UNION ALL
SELECT f[1], f[2], f[3]::TIMESTAMP, f[4]::TIMESTAMP, f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13],
       f[14], f[15], f[16], if(f[1] IN (SELECT admission_id FROM admission), 'updated', 'inserted')
FROM delivered
