"""The jobs: ``DataFrame -> DataFrame`` functions and ``run_*`` entry points.

Each ``run_*(spark, data_dir)`` reads the input tables of one data folder,
pins the session to UTC and returns the job's result as a DataFrame (after
writing any table the job owns to a fresh folder under the shared checkpoint
root).
"""
