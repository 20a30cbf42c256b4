SELECT * EXCLUDE (champion_completion, loyal_completion, duration_factor,
                  absent, shorter_sessions, falling_ratings)
FROM ${standard_segments}
