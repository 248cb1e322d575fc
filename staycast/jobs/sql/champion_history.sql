SELECT * EXCLUDE (turn) FROM @champion_replay
