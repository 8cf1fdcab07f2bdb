import os

# The reference implementations solve thousands of small linear systems, where multithreading only adds overhead.
os.environ.setdefault("OMP_NUM_THREADS", "1")
