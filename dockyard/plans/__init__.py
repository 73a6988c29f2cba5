"""The jobs: one function per report or load, each taking the session and the folder
holding the tables and returning a DataFrame.  Jobs whose result plain SQL can state
carry that SQL beside them as a ``*_SQL`` constant."""
