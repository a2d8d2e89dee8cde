"""Streaming jobs.

None uses a watermark. Lateness is a matter of each series, readings come weeks late, and one logger with its clock
in the future would push a shared watermark past everybody else.
"""
