SELECT max(release_date) FROM vocabulary_lines
