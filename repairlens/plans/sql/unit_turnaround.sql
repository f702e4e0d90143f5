WITH receipts AS (
  SELECT RMA_dim_id, min(date) AS first_receipt FROM prep_rma_ops
  WHERE process_status = 'Receipt' AND date IS NOT NULL GROUP BY RMA_dim_id),
ships AS (
  SELECT RMA_dim_id, max(date) AS last_shipped FROM prep_rma_ops
  WHERE process_status = 'Shipped' AND date IS NOT NULL GROUP BY RMA_dim_id),
spans AS (
  SELECT serial_number, rma_number, min(datetime_checkin) AS first_checkin, max(datetime_checkout) AS last_checkout
  FROM parsed_steps p, LATERAL (SELECT CASE WHEN regexp_full_match(p.rma_text, '[0-9]+') THEN TRY_CAST(p.rma_text AS BIGINT) END AS rma_number)
  GROUP BY serial_number, rma_number)
SELECT u.RMA_dim_id, u.rma_number, u.serial_number, r.first_receipt, s.last_shipped,
       date_diff('day', CAST(r.first_receipt AS DATE), CAST(s.last_shipped AS DATE)) AS days_receipt_to_ship,
       n.first_checkin, n.last_checkout,
       date_diff('second', n.first_checkin, n.last_checkout) / 3600.0 AS shop_floor_hours
FROM prep_units u
LEFT JOIN receipts r ON u.RMA_dim_id = r.RMA_dim_id
LEFT JOIN ships s ON u.RMA_dim_id = s.RMA_dim_id
LEFT JOIN spans n ON u.serial_number = n.serial_number AND u.rma_number = n.rma_number
