"""The series catalog: one denormalized row per series, built from all sources."""
