"""Job entry points. Every public function in the job modules is both a job and a CLI command.

A job is called as `job(spark, data_dir, **options)` and returns its result as a DataFrame.
`data_dir` holds the input tables. Jobs that write output take an `out_dir`; rerunning one with the
same `out_dir` is always safe and completes any work left by an interrupted run. These jobs also
read the forecasts that earlier jobs loaded into that directory. `day` defaults to
`defaults.get_run_date()`.
"""
