"""nestforge: turn related relational tables into nested documents with Spark.

A declarative spec (:mod:`nestforge.spec`) names the tables, their declared
columns, the fields each row becomes and the parent-child edges.  The
operators read the tables, shape rows into sub-documents, embed children in
their parents as arrays of structs, check keys and counts, write document
collections and look documents up by nested path.  Everything is expressed
with the DataFrame API so Catalyst plans the scans, shuffles and joins.

The hospital configuration (patients with admissions, ICU stays, notes and
diagnoses, plus a diagnosis-code dictionary) lives in
:mod:`nestforge.plans.clinical`.
"""

__version__ = "0.1.0"
