"""DuckDB SQL that states what some jobs return, kept beside the jobs as ``.sql`` files.

Each file is named for what it computes and reads the input tables as views
under their own names.  The tests run each statement on DuckDB and compare it
with the Spark job.
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file (in this folder) that computes the same rows.
SQL_FILES: dict[str, str] = {
    "read_lines": "text_lines.sql",
    "tokenize_space": "space_tokens.sql",
    "word_count_space_files": "space_word_count.sql",
    "word_count_access_lines": "log_line_word_count.sql",
    "sum_bytes_by_vhost": "bytes_by_vhost.sql",
    "student_table_scan": "student_scan.sql",
    "generate_rows_last": "generation_skeleton_last.sql",
    "generate_rows_drop": "generation_skeleton_drop.sql",
    "basket_pairs": "basket_pairs.sql",
    "basket_pair_counts": "basket_pair_counts.sql",
    "expand_keypad_codes": "keypad_spellings.sql",
    "keypad_dictionary_words": "keypad_words.sql",
    "dict_domain_update": "updated_domains.sql",
    "keypad_near_words": "keypad_near_words.sql",
    "dict_slice_requests": "slice_requests.sql",
    "corpus_nearest_entries": "nearest_entries.sql",
    "dict_domain_englishwords": "englishwords_domain.sql",
    "dict_slice": "languages_slice.sql",
    "dict_head": "colors_head.sql",
    "corpus_word_domain": "corpus_domain.sql",
    "dict_load_lists": "first_load_lists.sql",
    "dict_registry_upsert": "registry_upsert.sql",
    "dictionary_init_registry": "registry_replay.sql",
    "dict_words_refresh_count": "words_refresh_count.sql",
    "dict_words_refresh_content": "words_refresh_content.sql",
    "publish_partitioned_tables": "published_partitions.sql",
}


def load_sql(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    return {job: load_sql(f) for job, f in SQL_FILES.items()}
