WITH steps AS (
  SELECT DISTINCT step_id, split_part(serial_no, '.', 1) AS serial_number, workorder, trans_seq, sn_attr_code, operation, status, datetime_checkin, datetime_checkout
  FROM process_steps)
SELECT * FROM steps a WHERE NOT EXISTS (
  SELECT 1 FROM steps b WHERE b.step_id <> a.step_id AND b.serial_number IS NOT DISTINCT FROM a.serial_number
    AND b.trans_seq = a.trans_seq AND b.sn_attr_code = a.sn_attr_code)
