"""Revenue, marketing, support, web and risk reports.

Fact tables are pre-aggregated by key before joining to dimensions, so hot keys never skew a join.
"""
