-- uses: money_readings
SELECT record_no, field, cleaned, token, amount FROM money_readings WHERE is_default
