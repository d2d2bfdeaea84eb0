"""The warehouse of a group of web shops, as ready-made jobs.

Every job takes a session and the folder with the landing tables, and returns a DataFrame. Jobs that
write tables also take `warehouse_dir`; without it they use a scratch folder. `sql/` says in plain SQL
what each job computes, and the tests hold the jobs to it.
"""
