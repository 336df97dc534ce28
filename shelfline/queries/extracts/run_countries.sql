-- The countries that the daily job covers by default.
SELECT unnest(['ID', 'MY', 'TH', 'VN', 'TW', 'PH']) AS country
