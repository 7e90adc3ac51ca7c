SELECT * FROM raw_replay
