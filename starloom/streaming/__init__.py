"""Streaming jobs over tables that continually receive new files.

Each job is a function of ``(spark, data_dir, output_dir, files_per_batch)``. It processes all
available files, stops, and returns the current contents of its output table. Rerunning it with the
same ``output_dir`` resumes from its checkpoint, including after a crash.

Register rows can arrive weeks late and must not be dropped, so no job sets a watermark. State is
kept on disk, and results are independent of arrival order and micro-batch boundaries.
"""
