"""Memory management for reused Python workers, which otherwise retain their peak memory until the executor exits."""

from collections.abc import Callable
from functools import cache

import pyarrow as pa

_caches = []


def kept_between_tasks(load: Callable) -> Callable:
    """Cache a loader's results across tasks until `release_worker_memory` is called on the worker."""
    _caches.append(cache(load))
    return _caches[-1]


def release_worker_memory() -> None:
    """Clear the caches filled by earlier tasks and return unused memory to the operating system."""
    for cached_loader in _caches:
        cached_loader.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
