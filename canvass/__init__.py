"""canvass: survey analytics on Spark.

Reads wide developer-survey exports, cleans out header rows and missing
answers, and answers three kinds of question at any scale: what share of a
cohort falls in a set of categories, which items of a multi-select answer are
most common, and how a numeric answer averages across groups.

Modules:

- ``canvass.functions``: column expressions over one answer (trim, split, parse, format);
- ``canvass.operators``: DataFrame operators (filters, aggregates, orderings, approximations);
- ``canvass.sources``: the survey tables, raw export lines and saved result text;
- ``canvass.plans``: the survey reports as DataFrame functions;
- ``canvass.streaming``: incremental reports and loads over landing export files;
- ``canvass.jobs``: runnable jobs ``run_*(spark, tables_dir)`` that read, compute and write.
"""

__version__ = "0.1.0"
