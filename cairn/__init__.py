"""cairn: batch and streaming analytics jobs on Spark DataFrames.

Four kinds of work are covered:

* station climate: per-station and per-year temperature means from raw CSV lines;
* word counts over plain text;
* link analysis: a link graph extracted from an HTML page dump, PageRank and rankings;
* training data from 3-D image stacks: labelled, sampled and augmented voxel patches.

Every job is a function from DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
