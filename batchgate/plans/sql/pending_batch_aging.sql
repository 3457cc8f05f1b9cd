-- uses: _feeds _reports _progress
SELECT key, received, expected, last_at,
    (epoch_us((SELECT max(created_at) FROM raw WHERE key IS NOT NULL AND value IS NOT NULL)) - epoch_us(last_at))
        / 3600000000.0 AS age_hours
FROM progress WHERE state = 'pending'
