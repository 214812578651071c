SELECT * FROM clean_spectra
QUALIFY pos = max(pos) OVER (PARTITION BY device_id, polled_at, slot)
