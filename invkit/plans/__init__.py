"""End-to-end jobs: trusted rebuild, business rebuild, the daily refresh and cycle."""
