SELECT job_key, account_id, job_id, has_emergency_language,
  CAST(contains(txt, 'leak') AS INTEGER) + CAST(contains(txt, 'flooding') AS INTEGER) + CAST(contains(txt, 'urgent') AS INTEGER)
  + CAST(contains(txt, 'asap') AS INTEGER) + CAST(contains(txt, 'broken') AS INTEGER) + CAST(contains(txt, 'no hot water') AS INTEGER)
  + CAST(contains(txt, 'safety') AS INTEGER) + CAST(contains(txt, 'emergency') AS INTEGER) + CAST(contains(txt, 'burst') AS INTEGER)
  + CAST(contains(txt, 'flood') AS INTEGER) + CAST(contains(txt, 'damage') AS INTEGER) + CAST(contains(txt, 'dangerous') AS INTEGER)
  AS matched_keyword_count
FROM js
