-- Each organisation's five commonest procedure codes per year.
WITH procedures AS (
    SELECT * FROM procedure_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, proc_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), counts AS (
    SELECT author_org, year(proc_date AT TIME ZONE 'UTC')::INTEGER AS proc_year, proc_code,
           count(*) AS procedure_count
    FROM procedures WHERE author_org IS NOT NULL AND proc_date IS NOT NULL
    GROUP BY ALL
)
SELECT author_org, proc_year,
       (row_number() OVER (same_year ORDER BY procedure_count DESC, proc_code))::INTEGER AS place,
       proc_code, procedure_count,
       procedure_count / sum(procedure_count) OVER same_year AS year_share
FROM counts
WINDOW same_year AS (PARTITION BY author_org, proc_year)
QUALIFY place <= 5
