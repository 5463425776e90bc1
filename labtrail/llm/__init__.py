"""Training-data preparation: operators that turn raw documents and web pages
into a clean, deduplicated and balanced text corpus."""
