WITH unscaled AS (
    SELECT DISTINCT case_id, column_name, num_value
    FROM ${raw_cells}
    WHERE table_name = 'static_0' AND kind = 'number'
)
SELECT * FROM (SELECT case_id, column_name, z FROM ${z_scores}) PIVOT (max(z) FOR column_name IN (
    'credamount_770a', 'annuity_780a', 'disbursedcredamount_1113a', 'price_1097a', 'downpmt_116a',
    'currdebt_22a', 'totaldebt_9a', 'maininc_215a', 'lastrejectcredamount_222a',
    'inittransactionamount_650a', 'maxlnamtstart6m_4525199a', 'maxdpdlast3m_392p',
    'maxdpdlast12m_727p', 'maxdpdlast24m_143p', 'maxdpdtolerance_374p', 'avgdbddpdlast24m_3658932p',
    'pctinstlsallpaidlate1d_3546856l', 'pctinstlsallpaidlate4d_3546849l',
    'pctinstlsallpaidearl3d_427l', 'eir_270l', 'interestrate_311l', 'deferredmnthsnum_166l',
    'clientscnt_157l', 'numinstlsallpaid_934l', 'numinstpaidearly3d_3546850l',
    'numinstlswithdpd10_728l', 'numrejects9m_859l', 'mobilephncnt_593l', 'pmtnum_254l'
))
