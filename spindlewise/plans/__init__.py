"""End-to-end jobs: decoded readings, cycles, alarms, production, utilization,
the fleet snapshot, checks and refresh jobs.

Modules hold DataFrame-to-DataFrame functions plus `*_job(spark, data_dir)`
functions that read a data set folder and return the job's result.
"""
