"""Incremental versions of the cleaning and judging steps.

Streams read raw extract files as they land in a folder.  Each micro-batch is merged
into stored tables that say which keys were seen before, and the stream's checkpoint
says which batch comes next, so a restart resumes where the last batch ended.
"""
