SELECT serial_number, trans_seq, sn_attr_code, count(*) AS n_rows FROM prep_process
GROUP BY serial_number, trans_seq, sn_attr_code HAVING count(*) > 1
