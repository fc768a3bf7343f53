"""Stream forms of the jobs: watermarked windows, keyed state, upserts."""
