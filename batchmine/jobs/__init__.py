"""Jobs that read and write text files, then read their output back as a DataFrame.

Jobs that accept ``rejects`` quarantine malformed input lines in that directory and continue.
If it is not set, they fail on the first malformed line.
"""
