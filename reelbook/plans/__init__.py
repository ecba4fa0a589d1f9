"""End-to-end jobs: each takes a session and the folder of input tables
(plus output folders where a job writes) and returns a DataFrame."""
