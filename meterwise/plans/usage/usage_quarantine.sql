-- Rejected meter rows: unusable rows (no total, or a missing SKU part) and the copies beyond the first of a usable row.
WITH r AS (
  SELECT timestamp_hour, organization_id, account_id, recorded_at,
         CASE WHEN usage_total IS NULL THEN 'null_total'
              WHEN usage_compute IS NULL OR usage_storage IS NULL OR usage_backup IS NULL OR usage_transfer IS NULL
                THEN 'missing_sku'
              WHEN row_number() OVER (
                     PARTITION BY timestamp_hour, organization_id, account_id, billing_status, usage_total,
                                  usage_compute, usage_storage, usage_backup, usage_transfer, recorded_at) > 1
                THEN 'repeated'
         END AS reason
  FROM usage_hours)
SELECT * FROM r WHERE reason IS NOT NULL
