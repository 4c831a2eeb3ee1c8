"""The batch jobs.

Each takes a session and the folder of the input tables, and returns its result as a DataFrame. A job
that stores something also takes `output_dir`, the warehouse to store it in. Without one, it uses a
fresh place in the cluster's shared folder.
"""

# How many products a customer is shown.
DEFAULT_TOP_K = 5
