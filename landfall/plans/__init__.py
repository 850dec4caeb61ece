"""Load plans: the jobs that build, maintain and export the star schema."""
