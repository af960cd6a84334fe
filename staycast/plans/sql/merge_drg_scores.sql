SELECT admission_id, (SELECT count(*) FROM drg_code WHERE admission_id = stay.admission_id) AS drg_rows,
       coalesce(best.drg_severity, 0) AS drg_severity, coalesce(best.drg_mortality, 0) AS drg_mortality,
       best.drg_severity IS NULL OR best.drg_mortality IS NULL AS defaulted
FROM admission stay LEFT JOIN $gravest_drg best USING (admission_id)
