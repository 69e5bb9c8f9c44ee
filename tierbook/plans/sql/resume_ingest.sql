SELECT upload_id, if(uploaded_at < TIMESTAMPTZ '2026-05-01 00:00:00+00', 1, 2) AS run_no, status,
    if(status = 'accepted', line_count, 0) AS saved_lines, count(row_no) AS live_facts,
    coalesce(sum(tier1_amount), 0)::DECIMAL(25, 2) AS live_tier1
FROM validate_uploads JOIN uploads USING (upload_id) LEFT JOIN ingested_lines USING (upload_id)
GROUP BY ALL
