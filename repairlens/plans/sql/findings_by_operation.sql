SELECT OPN_Map, dh_failure, count(*) AS n_rows FROM findings GROUP BY OPN_Map, dh_failure
