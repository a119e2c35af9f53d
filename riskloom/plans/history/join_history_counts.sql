SELECT case_id, week_num, target,
       applications.n AS count_num_group1,
       persons.n AS count_num_group1_person1,
       taxes.n AS count_num_group1_tax_registry_a,
       contracts.n AS count_num_group1_cb_a_1,
       payments.n AS count_num_group1_cb_a_2,
       payments.n AS count_num_group2
FROM case_base
LEFT JOIN (SELECT case_id, count(*) AS n FROM applprev_1 GROUP BY ALL) applications USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM person_1 GROUP BY ALL) persons USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM tax_registry_a_1 GROUP BY ALL) taxes USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM credit_bureau_a_1 GROUP BY ALL) contracts USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n FROM credit_bureau_a_2 GROUP BY ALL) payments USING (case_id)
