-- uses: bootstrap_verify, bootstrap_purge
SELECT (SELECT ok FROM bootstrap_verify) AS ok, count(*) FILTER (outcome = 'deleted') AS deleted_rows,
       coalesce(sum(deleted_child_rows), 0)::BIGINT AS deleted_child_rows,
       count(*) FILTER (outcome = 'skipped') AS skipped_rows,
       count(DISTINCT batch_no) FILTER (outcome = 'deleted') AS batches
FROM bootstrap_purge
