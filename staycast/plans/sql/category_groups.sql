-- The broad group of each listed service code, admission type and admission location.
SELECT column_name, unnest(members) AS category, group_name
FROM (VALUES
    ('first_service', 'Medical', ['MED', 'CMED', 'NMED', 'OMED']),
    ('first_service', 'Surgical', ['SURG', 'NSURG', 'VSURG', 'TSURG', 'CSURG', 'PSURG']),
    ('first_service', 'Specialized', ['ORTHO', 'ENT', 'GU', 'GYN', 'EYE', 'DENT', 'OBS']),
    ('admission_type', 'Urgent', ['URGENT', 'EW EMER.', 'DIRECT EMER.']),
    ('admission_type', 'Observation',
        ['EU OBSERVATION', 'OBSERVATION ADMIT', 'DIRECT OBSERVATION', 'AMBULATORY OBSERVATION']),
    ('admission_type', 'Planned', ['ELECTIVE', 'SURGICAL SAME DAY ADMISSION']),
    ('admission_location', 'Referrals', ['PHYSICIAN REFERRAL', 'CLINIC REFERRAL', 'WALK-IN/SELF REFERRAL']),
    ('admission_location', 'External Transfers',
        ['TRANSFER FROM HOSPITAL', 'TRANSFER FROM SKILLED NURSING FACILITY']),
    ('admission_location', 'Internal Procedural Transfers',
        ['PACU', 'PROCEDURE SITE', 'INTERNAL TRANSFER TO OR FROM PSYCH', 'AMBULATORY SURGERY TRANSFER'])
) AS listed(column_name, group_name, members)
