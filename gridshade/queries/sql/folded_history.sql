SELECT * REPLACE (upper(trim(device_code, ' ')) AS device_code) FROM inverter_day
