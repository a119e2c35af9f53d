WITH typed AS (
    SELECT * REPLACE (
        if(isfinite(mainoccupationinc_384a), mainoccupationinc_384a::DOUBLE, NULL)
            AS mainoccupationinc_384a,
        try_cast(regexp_extract(birth_259d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS birth_259d,
        try_cast(regexp_extract(empl_employedfrom_271d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS empl_employedfrom_271d
    )
    FROM person_1
)
SELECT case_id,
       count(num_group1) AS count_num_group1,
       count(mainoccupationinc_384a) AS count_mainoccupationinc_384a,
       count(familystate_447l) AS count_familystate_447l,
       count(relationshiptoclient_642t) AS count_relationshiptoclient_642t,
       min(mainoccupationinc_384a) AS min_mainoccupationinc_384a,
       avg(mainoccupationinc_384a) AS mean_mainoccupationinc_384a,
       max(mainoccupationinc_384a) AS max_mainoccupationinc_384a,
       last(mainoccupationinc_384a ORDER BY num_group1) AS last_mainoccupationinc_384a,
       max(birth_259d) AS max_birth_259d,
       last(birth_259d ORDER BY num_group1) AS last_birth_259d,
       min(empl_employedfrom_271d) AS min_empl_employedfrom_271d,
       DATE '1970-01-01' + floor(avg(empl_employedfrom_271d - DATE '1970-01-01'))::INT
           AS mean_empl_employedfrom_271d,
       max(empl_employedfrom_271d) AS max_empl_employedfrom_271d,
       max(incometype_1044t) AS max_incometype_1044t,
       last(incometype_1044t ORDER BY num_group1) AS last_incometype_1044t,
       max(relationshiptoclient_642t) AS max_relationshiptoclient_642t,
       last(relationshiptoclient_642t ORDER BY num_group1) AS last_relationshiptoclient_642t,
       max(familystate_447l) AS max_familystate_447l,
       max(empl_industry_691l) AS max_empl_industry_691l,
       max(safeguarantyflag_411l) AS max_safeguarantyflag_411l,
       last(safeguarantyflag_411l ORDER BY num_group1) AS last_safeguarantyflag_411l,
       max(contaddr_matchlist_1032l) AS max_contaddr_matchlist_1032l,
       last(contaddr_matchlist_1032l ORDER BY num_group1) AS last_contaddr_matchlist_1032l
FROM typed
GROUP BY case_id
