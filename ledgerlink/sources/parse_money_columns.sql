SELECT file_id, line_no, account_id,
       CAST(TRY_CAST(replace(replace(shipping_charge, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS shipping_charge,
       CAST(TRY_CAST(replace(replace(total_promotions, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS total_promotions,
       CAST(TRY_CAST(replace(replace(total_charged, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS total_charged
FROM report_orders
