-- Paging completeness and retries per registry query.
WITH kept AS (
    SELECT p.* FROM registry_pages p
    JOIN (SELECT arg_min(page_id, (fetched_at, page_id)) AS page_id FROM registry_pages GROUP BY query_id, page_no) k
      ON p.page_id = k.page_id
),
fetches AS (
    SELECT query_id, count(*)::BIGINT AS n_fetches, count(DISTINCT page_no)::BIGINT AS n_pages,
           max(page_no) AS last_page
    FROM registry_pages GROUP BY query_id
),
per AS (
    SELECT query_id, sum(coalesce(len(rows), 0))::BIGINT AS n_rows, min(page_no) AS first_page,
           arg_max(coalesce(len(rows), 0) = 0 AND cursor IS NULL, page_no) AS last_ok,
           count_if(cursor IS NULL) AS n_no_cursor,
           bool_or(page_no = 0 AND coalesce(len(columns), 0) > 0) AS has_header
    FROM kept GROUP BY query_id
)
SELECT f.query_id, f.n_fetches, f.n_pages, f.n_fetches - f.n_pages AS n_retried, f.last_page, p.n_rows,
       (p.first_page = 0 AND f.n_pages = f.last_page + 1 AND coalesce(p.last_ok, false)
        AND p.n_no_cursor = 1 AND coalesce(p.has_header, false)) AS complete
FROM fetches f JOIN per p ON f.query_id = p.query_id
