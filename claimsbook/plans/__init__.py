"""Query jobs: each function takes a session and a tables folder and returns a DataFrame.

The functions read the landed raw tables, compose operators, and leave
planning to Catalyst. Jobs that write tables take an output folder too.
"""
