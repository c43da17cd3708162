-- The entry in force for each sheet and key.
SELECT sheet, key1, key2, value1, value2
FROM mapping_sheets
QUALIFY row_id = max(row_id) OVER (
    PARTITION BY sheet, key1, if(sheet IN ('zone', 'top60'), key2, NULL))
