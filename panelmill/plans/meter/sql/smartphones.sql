SELECT device_key FROM device_dm WHERE device_type = 'smartphone'
