"""Jobs over a tables folder, one function per job, each taking (spark, folder) and returning a DataFrame."""
