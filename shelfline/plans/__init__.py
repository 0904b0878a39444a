"""Extract, load and mart refresh jobs, and the pipelines that combine them."""
