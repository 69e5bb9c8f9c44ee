WITH totals AS (
    SELECT upload_id, row_no, CASE WHEN cells[1] ILIKE '%total%' THEN 'grand' ELSE 'customer' END AS level,
        CASE level WHEN 'grand' THEN 0 ELSE lag(row_no, 1, 0) OVER (PARTITION BY upload_id ORDER BY row_no) END AS since,
        c['Invoice Total'].money AS printed_sales, c['Total Rep Due'].money AS printed_revenue
    FROM data_rows
    WHERE layout = 'grouped' AND (cells[1] ILIKE '%total%' OR c['Cust. ID'].text ILIKE '%total%')
), covered AS (
    SELECT totals.upload_id, totals.row_no, level, count(line.row_no) AS line_count,
        coalesce(sum(invoice_total), 0)::DECIMAL(25, 2) AS line_sales,
        coalesce(sum(total_rep_due), 0)::DECIMAL(25, 2) AS line_revenue, printed_sales, printed_revenue
    FROM totals
    LEFT JOIN load_grouped AS line ON line.upload_id = totals.upload_id AND line.row_no BETWEEN since AND totals.row_no
    GROUP BY ALL
)
SELECT *, (line_sales = printed_sales AND line_revenue = printed_revenue) IS TRUE AS agrees FROM covered
