-- Three inserts submitted together, each into its own sink.
-- Score and metric changes use five-minute idle retention.

INSERT INTO behavior_rows
SELECT user_id, item_id, behavior, ts FROM behavior_ingest;

INSERT INTO score_changes
SELECT user_name, change_no, op, score, ts FROM latest_score_changes;

INSERT INTO metric_changes
SELECT key1, change_no, op, cnt, val1_sum, val2_max FROM group_stats_changes;
