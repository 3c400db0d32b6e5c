"""The questions and jobs built from the operators.

* ``report``          -- the ten report analyses, on raw rows, with their SQL.
* ``vehicle_level``   -- the same questions as their titles put them.
* ``exploration``     -- frequency tables, rankings and per-label profiles.
* ``crash_facts``     -- crash fact table, person-vehicle records, time series.
* ``quality``         -- column profiles, label variants, corrections, unkeyed rows.
* ``maintenance``     -- current-version tables, merges, clean copies, publishing, exports.
* ``report_document`` -- all ten answers as one nested record.
* ``jobs``            -- one entry point per question, taking (spark, folder of extracts).
"""
