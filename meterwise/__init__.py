"""meterwise: revenue and customer analytics as Spark DataFrame jobs.

The package turns the raw tables of a usage-billed, subscription-sold software
business (metering, subscription snapshots, web and product tracking, CRM
contacts, a prepaid-credit ledger and credit orders) into the reports a data
team runs: customer acquisition and churn, run rate, ARR movements, marketing
funnel conversion, identity resolution, session settlement, credit accounting
and IP geolocation.

Layout:

* ``functions``  - Column expressions shared by the jobs (calendar keys, entity
  keys, text parsing, IPv4 parsing, channel rules).
* ``operators``  - DataFrame-in, DataFrame-out building blocks, one module per
  business domain.
* ``plans``      - named jobs that read the raw tables from a folder and compose
  operators; each is a function of ``(spark, data_dir)``.
* ``sources``    - table readers and the sinks the jobs write to.
* ``streaming``  - incremental and Structured Streaming versions of the jobs
  whose inputs arrive over time.
"""

__version__ = "0.1.0"
