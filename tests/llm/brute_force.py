"""Python reference implementations of the exact corpus queries, written for clarity."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import cycle, groupby, permutations

import sentencepiece
import xxhash
import zstandard


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def load_reference_tokenizer():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def exact_duplicates(documents):
    groups = defaultdict(list)
    for row in documents:
        groups["".join(split_words(row["text"]))].append(
            (-len(row["text"] or ""), row["doc_id"])
        )
    for text, members in groups.items():
        summary = {
            "keep_id": min(members)[1],
            "group_size": len(members),
            "text_sha256": sha256(text.encode()),
        }
        yield from (
            {"doc_id": doc_id, "kept": doc_id == summary["keep_id"], **summary}
            for _, doc_id in members
        )


def predict_language(letters, dictionaries):
    """Return the predicted language and its margin, using a new compressor per language and 1 KiB chunk."""
    max_dict_size = max(map(len, dictionaries.values()))
    options = {
        "source_size": 1024,
        "dict_size": max_dict_size,
        "min_match": 4,
        "write_content_size": False,
    }
    parameters = zstandard.ZstdCompressionParameters.from_level(6, **options)

    def compressed_size(lang, start):
        dictionary = zstandard.ZstdCompressionDict(
            dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return len(
            compressor.compress(b" " + letters[start : start + 1024] + b" " * 64)
        )

    sizes = [
        (sum(compressed_size(lang, i) for i in range(0, len(letters), 1024)), lang)
        for lang in dictionaries
    ]
    (best_size, lang), (second_best_size, _), *_ = sorted(sizes)
    return lang, (second_best_size - best_size) / second_best_size


def toxicity_score(text, model):
    """Return the maximum toxicity score over sliding windows at every offset. Assumes ASCII text."""
    letters = f" {re.sub('[^a-z]+', ' ', ascii_lower(text))} "
    offsets = [
        end
        for end in range(len(letters))
        if letters[end] == " " or letters[end + 1] != " "
    ]
    match_ends = {
        cue: [end for end in offsets if letters.endswith(cue, 0, end + 1)]
        for cue in model.weights
    }

    def logit(start):
        counts = {
            cue: sum(start <= end < start + 768 for end in match_ends[cue])
            for cue in match_ends
        }
        return model.bias + sum(
            weight * math.sqrt(min(counts[cue], 4))
            for cue, weight in model.weights.items()
        )

    return 1 / (1 + math.exp(-max(map(logit, range(len(letters))))))


def pivotal_sample(sizes, masses, rng):
    """Run pivotal sampling one pair at a time, with the same pairing and random draws as the vectorised version."""
    masses = list(masses)
    active = list(range(len(sizes)))
    while (n_pairs := len(active) // 2) > 0:
        pairs = zip(active[:n_pairs], active[n_pairs:])
        active = active[2 * n_pairs :]
        for first, second in pairs:
            pair_mass = masses[first] + masses[second]
            upper = min(pair_mass, sizes[first])
            lower = max(pair_mass - sizes[second], 0)
            if rng.random() * (upper - lower) >= masses[first] - lower:
                first, second = second, first
            masses[first] = min(pair_mass, sizes[first])
            masses[second] = pair_mass - masses[first]
            active.append(second if masses[first] == sizes[first] else first)
    return masses


def removed_byte_masks(texts, window):
    """Return a mask per document id, marking bytes in any window that also occurs in a text with a smaller id."""
    seen, masks = set(), {}
    for doc_id, text in sorted(texts.items()):
        windows = [
            text[start : start + window] for start in range(len(text) - window + 1)
        ]
        masks[doc_id] = [False] * len(text)
        for start, content in enumerate(windows):
            if content in seen:
                masks[doc_id][start : start + window] = [True] * window
        seen.update(windows)
    return masks


def repeated_span_removal(documents):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    for doc_id, mask in removed_byte_masks(texts, 50).items():
        yield {
            "doc_id": doc_id,
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "n_spans": sum(removed for removed, _ in groupby(mask)),
            "kept_sha256": sha256(
                bytes(byte for byte, removed in zip(texts[doc_id], mask) if not removed)
            ),
        }


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def connected_components(fingerprints, max_distance):
    """Map each document id to the smallest id in its connected component."""
    component = {}
    for root in sorted(fingerprints):
        queue = [root] if component.setdefault(root, root) == root else []
        for doc_id in queue:
            for other, value in fingerprints.items():
                if (
                    other not in component
                    and ((value ^ fingerprints[doc_id]) % 2**64).bit_count()
                    <= max_distance
                ):
                    component[other] = root
                    queue.append(other)
    return component


def near_duplicates(documents):
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in documents}
    for doc_id, component_id in connected_components(fingerprints, 3).items():
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }


def token_round_trips(documents):
    tokenizer = load_reference_tokenizer()
    for row in documents:
        ids = tokenizer.encode(row["text"] or "")
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()),
            "decoded_sha256": sha256(tokenizer.decode(ids).encode()),
        }


def quality_rule_verdicts(documents):
    """Yield quality counts and verdicts per document, evaluating only the base rules."""
    for row in documents:
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        }


def source_mix(documents):
    """Yield document sizes, source sizes and source targets, without sampling."""
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    for row in documents:
        yield {
            "doc_id": row["doc_id"],
            "size": len(split_words(row["text"])),
            "source_size": sizes[row["source"]],
            "target": (targets | capped)[row["source"]],
        }


def near_pairs(words):
    def is_one_edit_apart(first, second):
        prefix_len = len(os.path.commonprefix([first, second]))
        return any(
            first[prefix_len + a :] == second[prefix_len + b :]
            for a, b in ((0, 1), (1, 0), (1, 1))
        )

    return [pair for pair in permutations(sorted(words), 2) if is_one_edit_apart(*pair)]


def spelling_variants(texts):
    all_counts = Counter(
        ascii_lower(word)
        for text in texts
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    counts = {word: n for word, n in all_counts.items() if len(word) >= 5 and n >= 3}
    similar = {
        word: [pair[1] for pair in pairs]
        for word, pairs in groupby(near_pairs(counts), lambda pair: pair[0])
    }
    most_frequent = {
        word: max(neighbours, key=counts.get) for word, neighbours in similar.items()
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        n_near = len(similar.get(word, []))
        yield {
            "word": word,
            "form": form,
            "root": root,
            "n": n,
            "n_near": n_near,
            "form_n": counts.get(form),
        }


def secret_findings(documents):
    """Yield secret detection results per document, evaluating only the base rules."""
    rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    for row in documents:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[1]) >= min_length
        ]
        serialised = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in rules}
        yield {
            "doc_id": row["doc_id"],
            **counts,
            "base_sha256": sha256(serialised.encode()),
        }


def best_matches(documents, items):
    def count_terms(row):
        return Counter(re.findall("[a-z0-9\x80-\U0010ffff]+", ascii_lower(row["text"])))

    bags = [(row["doc_id"], bag) for row in documents if (bag := count_terms(row))]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)
    idf = {
        term: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def bm25_score(bag, terms):
        norm = 50 + 50 * bag.total() * len(bags) // total_terms
        return sum(
            idf[term] * (10**9 * bag[term] // (1000 * bag[term] + 20 * norm))
            for term in bag.keys() & terms
        )

    for item in items:
        terms = set(count_terms(item))
        top_matches = sorted((-bm25_score(bag, terms), doc_id) for doc_id, bag in bags)[
            :50
        ]
        for rank, (neg_score, doc_id) in enumerate(top_matches, 1):
            if neg_score:
                yield {
                    "item_id": item["item_id"],
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": -neg_score,
                }
