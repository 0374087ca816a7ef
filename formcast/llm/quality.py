"""Judge the quality of texts with a small convolutional network over their bytes.

Learned filters look at every run of ``WIDTH`` bytes, one run starting every ``STRIDE`` bytes, so runs overlap
and cover the whole text. Runs are gathered into overlapping chunks: a filter's answers are averaged over a
chunk, and the strongest chunk counts (max-pooling). A logistic layer turns the pooled answers into one
probability. Everything is numpy: since a filter's input is one-hot bytes, its answer is a sum of looked-up
weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.sampling import labelled_sample

WIDTH, STRIDE, FILTERS = 6, 2, 12
# Runs in half a chunk; chunks overlap by half.
HALF = 64
BLOCK = 1 << 16


@dataclass
class Network:
    filters: np.ndarray  # weight by place in the run, byte and filter
    bias: np.ndarray
    output: np.ndarray  # weight by pooled answer; the last is the constant


def _bytes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    pad = max(0, WIDTH - len(data)) + (len(data) - WIDTH) % STRIDE * (len(data) > WIDTH)
    return np.concatenate([data, np.zeros(pad, np.uint8)]) if pad else data


def _answers(net: Network, data: np.ndarray) -> np.ndarray:
    """The filters' answers (none below 0) to each run of bytes."""
    runs = (len(data) - WIDTH) // STRIDE + 1
    total = net.filters[0].take(data[0 : STRIDE * runs : STRIDE], 0)
    for j in range(1, WIDTH):
        total += net.filters[j].take(data[j : j + STRIDE * (runs - 1) + 1 : STRIDE], 0)
    total += net.bias
    return np.maximum(total, 0, out=total)


def _halves(answers: np.ndarray) -> np.ndarray:
    return np.add.reduceat(answers, np.arange(0, len(answers), HALF))


def _chunks(halves: np.ndarray, runs: int) -> np.ndarray:
    """Mean answers of each chunk: two halves that follow each other, or all of a short text."""
    if len(halves) < 2:
        return halves / max(runs, 1)
    sizes = np.full(len(halves), HALF)
    sizes[-1] = runs - HALF * (len(halves) - 1)
    return (halves[1:] + halves[:-1]) / (sizes[1:] + sizes[:-1])[:, None]


def score_text(net: Network, text: str | None) -> float:
    """Probability of label 1. Long texts are read in blocks, so memory doesn't grow with their bytes' answers."""
    data = _bytes(text)
    runs = (len(data) - WIDTH) // STRIDE + 1
    step = BLOCK // HALF * HALF
    halves = np.concatenate([_halves(_answers(net, data[at * STRIDE : (min(at + step, runs) - 1) * STRIDE + WIDTH])) for at in range(0, runs, step)])
    pooled = _chunks(halves, runs).max(0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ net.output[:-1] + net.output[-1], -30, 30))))


def fit_network(texts: list[str], labels: np.ndarray, passes: int = 12, seed: int = 3) -> Network:
    """Train by gradient descent (Adam), both labels weighing the same. Without texts every score is 0.5."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.append(rng.normal(0, 0.5, FILTERS), 0).astype(np.float32))
    if not len(texts):
        net.output[:] = 0
        return net
    data = [_bytes(t) for t in texts]
    weight = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1)) * len(labels)
    values = [net.filters, net.bias, net.output]
    slow, fast = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps = 0
    for _ in range(passes):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 32):
            slopes = [np.zeros_like(v) for v in values]
            batch = order[at : at + 32]
            for i in batch:
                answers = _answers(net, data[i])
                chunks = _chunks(_halves(answers), len(answers))
                top = chunks.argmax(0)
                pooled = np.append(chunks[top, np.arange(FILTERS)], 1)
                score = 1 / (1 + np.exp(-np.clip(pooled @ net.output, -30, 30)))
                error = weight[i] * (score - labels[i]) / len(batch)
                slopes[2] += error * pooled
                for f in range(FILTERS):
                    begin, end = top[f] * HALF, min((top[f] + 2) * HALF, len(answers))
                    hit = begin + np.flatnonzero(answers[begin:end, f])
                    slope = error * net.output[f] / (end - begin)
                    slopes[1][f] += slope * len(hit)
                    for j in range(WIDTH):
                        slopes[0][j, :, f] += slope * np.bincount(data[i][hit * STRIDE + j], minlength=256)
            steps += 1
            for k, value in enumerate(values):
                slow[k] += 0.1 * (slopes[k] - slow[k])
                fast[k] += 0.01 * (slopes[k] ** 2 - fast[k])
                value -= (0.01 * (slow[k] / (1 - 0.9**steps)) / (np.sqrt(fast[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return net


def fit_quality(labelled: DataFrame, per_label: int = 400, longest: int = 20_000) -> Network:
    """Train on about ``per_label`` rows (doc_id, text, quality) of each label, none over ``longest`` characters."""
    rows = labelled_sample(labelled, "quality", per_label, longest).toPandas()
    rows = rows.sort_values(["quality", "text"])
    return fit_network(rows["text"].tolist(), rows["quality"].to_numpy(int))


def score_quality(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` with score, the probability of good quality, from the text alone.

    A null text is scored like an empty one. A column named score is replaced.
    """
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(net, t) for t in texts], dtype=float)

    return documents.withColumn("score", scores("text"))
