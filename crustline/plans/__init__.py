"""Jobs: dataset publishing, the batch jobs and ready-to-run queries over a table folder."""
