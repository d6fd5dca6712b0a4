"""Query plans: the ten reports, profiles, status-table logic and the resumable batch runner."""
