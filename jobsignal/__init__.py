"""jobsignal: triage tradespeople's service jobs on Spark.

From the warehouse change logs of jobs, quotes, invoices, appointments and
estimates, a front-end action log and an account cohort, the package

* keeps the current revision of every entity and restricts it to the cohort,
* labels each job Urgent, Require Follow Up, Cold or NoAction with ordered,
  explainable rules, and adds seeded label noise,
* profiles coverage, staleness, the conversion funnel and engagement,
* builds a 63-column per-job feature matrix,
* fits and evaluates a class-balanced multinomial logistic regression,
* recommends one next action per job and rolls up the money at risk.

Every operator takes and returns Spark DataFrames; nothing is collected to the
driver except small fitted values (medians, moments, top-k values, weights).
"""

__version__ = "0.1.3"
