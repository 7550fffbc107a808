"""Graph algorithms that run in a single task, on a small graph or one partition of a large one. See ``graph`` for their results."""

import heapq
import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from itertools import islice

import pyarrow as pa

PATH_DIGITS = 38
OUTPUT_BATCH_ROWS = 65_536
# A task's budget for enumerating walks within cycles, per edge of its edge limit.
WALKS_PER_LINK = 10
# Cycle classifications: paths can be enumerated in one task, path counts provably overflow, or undetermined.
WALKABLE = "walkable"
COUNTLESS = "countless"
TANGLED = "tangled"

_TOO_MANY = 10**PATH_DIGITS
_FAILED_PROOFS, _MOST_RETREATS = 8, 1_000

EdgeList = list[tuple]
# For each node, the number of edges to each of its targets.
EdgeCounts = defaultdict[int, Counter]


def _build_adjacency_list(links: EdgeList) -> dict[int, list[int]]:
    adjacency = defaultdict(list)
    for edge in links:
        adjacency[edge[0]].append(edge[1])
    return adjacency


def _strongly_connected_components(
    adjacency: dict[int, Collection[int]],
) -> list[list[int]]:
    """Return the strongly connected components in topological order (iterative Tarjan's algorithm)."""
    components, stack, index, lowlink = [], [], {}, {}

    def visit(node: int) -> tuple[int, Iterator[int]]:
        index[node] = lowlink[node] = len(stack)
        stack.append(node)
        return node, iter(adjacency[node])

    for root in list(adjacency):
        path = [] if root in index else [visit(root)]
        while path:
            node, pending = path[-1]
            unvisited = next(
                (target for target in pending if target not in index), None
            )
            if unvisited is not None:
                path.append(visit(unvisited))
                continue
            path.pop()
            lowlink[node] = min(
                lowlink[other] for other in (node, *adjacency[node]) if other in lowlink
            )
            if lowlink[node] == index[node]:
                components.append(stack[index[node] :])
                del stack[index[node] :]
                for member in components[-1]:
                    del lowlink[member]
    return components[::-1]


def reach(links: EdgeList) -> Iterator[tuple]:
    adjacency = _build_adjacency_list(links)
    first_hops = defaultdict(set)
    for _, target, origin in links:
        if origin is not None:
            first_hops[origin].add(target)
    for origin, frontier in first_hops.items():
        visited, distance = set(), 1
        while frontier:
            yield from ((origin, node, distance) for node in frontier)
            visited |= frontier
            frontier = {
                target
                for node in frontier
                for target in adjacency[node]
                if target not in visited
            }
            distance += 1


def cycles(links: EdgeList) -> Iterator[tuple]:
    for component in _strongly_connected_components(_build_adjacency_list(links)):
        if len(component) > 1:
            cycle_id = min(component)
            yield from ((node, cycle_id, len(component)) for node in component)


def _weights(links: EdgeList) -> Counter:
    """Return each source node's weight: the number of nodes it represents."""
    return Counter({source: weight for source, _, weight in links})


def follower_counts(links: EdgeList) -> Iterator[tuple]:
    """Yield weighted follower counts, propagating follower sets between components as integer bitsets.

    Weights are summed one bit position at a time, using a mask of the nodes whose weight has that bit set.
    """
    adjacency = _build_adjacency_list(links)
    weights = _weights(links)
    incoming_bits, bits_used = defaultdict(int), 0
    masks = [0] * max(weights.values(), default=0).bit_length()
    for component in _strongly_connected_components(adjacency):
        followers = ((1 << len(component)) - 1) << bits_used
        for bit in range(len(masks)):
            masks[bit] |= (
                sum(
                    (weights[node] >> bit & 1) << offset
                    for offset, node in enumerate(component)
                )
                << bits_used
            )
        bits_used += len(component)
        for node in component:
            followers |= incoming_bits.pop(node, 0)
        for target in {
            target for node in component for target in adjacency[node]
        }.difference(component):
            incoming_bits[target] |= followers
        total = sum(
            (followers & mask).bit_count() << bit for bit, mask in enumerate(masks)
        )
        yield from (
            (node, total - weights[node]) for node in component if total > weights[node]
        )


def _count_component_paths(
    start_counts: dict[int, int], out_edges: EdgeCounts, most_walks: float
) -> tuple[dict[int, int] | None, int]:
    """Count the simple paths within a component that end at each node, and return the counts with the walks used.

    Zero-length paths are included. The counts are None if enumeration would exceed ``most_walks``.
    """
    if sum(
        out_edges[node][target]
        for node in start_counts
        for target in out_edges[node]
        if target in start_counts
    ) <= len(start_counts):
        # In a simple cycle every walk visits every node exactly once, so no enumeration is needed.
        return dict.fromkeys(start_counts, sum(start_counts.values())), 0
    # Walks in a large component need a larger visited bitset, so each uses more of the budget.
    walk_cost = 1 + len(start_counts) // 1_000
    walks_used = 0
    if len(start_counts) * walk_cost > most_walks:
        return None, walks_used
    node_masks = {node: 1 << position for position, node in enumerate(start_counts)}
    end_counts = dict(start_counts)
    walks = {(node, node_masks[node]): count for node, count in start_counts.items()}
    while walks:
        next_walks = defaultdict(int)
        for (node, visited), count in walks.items():
            for target, edge_count in out_edges[node].items():
                if target in node_masks and not visited & node_masks[target]:
                    next_walks[target, visited | node_masks[target]] += (
                        count * edge_count
                    )
                    end_counts[target] += count * edge_count
            if walks_used + len(next_walks) * walk_cost > most_walks:
                return None, walks_used
        walks = next_walks
        walks_used = walks_used + len(next_walks) * walk_cost
    return end_counts, walks_used


def _count_simple_paths(
    out_edges: EdgeCounts, weights: Counter, incoming: Counter, most_walks: float
) -> dict[int, int | None] | None:
    """Count the simple paths that end at each node.

    A path cannot re-enter a component it has left, so visited nodes are only tracked within each component.
    """
    paths = {}
    for component in _strongly_connected_components(out_edges):
        start_counts = {
            node: min(incoming[node], _TOO_MANY) + weights[node] for node in component
        }
        end_counts, walks_used = _count_component_paths(
            start_counts, out_edges, most_walks
        )
        if end_counts is None:
            return None
        most_walks -= walks_used
        for node, count in end_counts.items():
            paths[node] = (
                count - weights[node] if count - weights[node] < _TOO_MANY else None
            )
            for target, edge_count in out_edges[node].items():
                incoming[target] += count * edge_count
    return paths


def path_counts(links: EdgeList, most_walks: float = math.inf) -> Iterator[tuple]:
    """Yield follower and path counts per node, with None for a path count that overflows.

    If enumerating the cycles exceeds ``most_walks``, yield a single all-None row instead.
    """
    out_edges = defaultdict(
        Counter,
        {
            source: Counter(targets)
            for source, targets in _build_adjacency_list(links).items()
        },
    )
    paths = _count_simple_paths(out_edges, _weights(links), Counter(), most_walks)
    if paths is None:
        yield None, None, None
    else:
        yield from (
            (node, followers, paths[node]) for node, followers in follower_counts(links)
        )


def line_up(links: EdgeList) -> Iterator[tuple]:
    """Yield each node's position in a breadth-first ordering of the undirected graph from a pseudo-peripheral node."""
    neighbours = _build_adjacency_list(
        sorted([*links, *(edge[::-1] for edge in links)])
    )

    def get_bfs_order(start: int) -> list[int]:
        order, visited = [start], {start}
        for node in order:
            unvisited = [
                neighbour for neighbour in neighbours[node] if neighbour not in visited
            ]
            order += unvisited
            visited.update(unvisited)
        return order

    positions = {}
    for start in neighbours:
        if start not in positions:
            for node in get_bfs_order(get_bfs_order(start)[-1]):
                positions[node] = len(positions)
    yield from positions.items()


def least_values(rows: EdgeList, step: int) -> Iterator[tuple]:
    """Run Dijkstra's algorithm from each origin's seeds.

    Each row is an edge or a seed, and includes the region range of the edge's target or the seed's node.
    """
    adjacency = defaultdict(list)
    region_ranges = {}
    seeds = defaultdict(list)
    for node, target, first_region, last_region, origin, value in rows:
        region_ranges[node if target is None else target] = first_region, last_region
        if target is None:
            heapq.heappush(seeds[origin], (value, node))
        else:
            adjacency[node].append(target)
    for origin, queue in seeds.items():
        visited = set()
        while queue:
            value, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                yield origin, node, value, *region_ranges[node]
                for target in adjacency[node]:
                    heapq.heappush(queue, (value + step, target))


def component_ranks(links: EdgeList) -> Iterator[tuple]:
    """Yield each node with its component's rank in a deterministic topological order."""
    for rank, component in enumerate(
        _strongly_connected_components(_build_adjacency_list(sorted(links)))
    ):
        yield from ((node, rank) for node in component)


def follower_bitmaps(rows: EdgeList, width: int) -> Iterator[tuple]:
    """Union one bitmap stripe along a block's edges and count the set bits. All edges must point to higher ids."""
    pending_bits = defaultdict(int)
    for node, first_bit, weight, out_edges, emit_bitmap, incoming_bitmap in sorted(
        rows
    ):
        low, high = (min(max(bit, 0), width) for bit in (first_bit, first_bit + weight))
        bits = (
            pending_bits.pop(node, 0)
            | int.from_bytes(incoming_bitmap or b"", "little")
            | ((1 << high) - (1 << low))
        )
        if bits:
            for target, _ in out_edges or ():
                pending_bits[target] |= bits
            yield node, bits.bit_count(), (
                bits.to_bytes(-(-bits.bit_length() // 8), "little")
                if emit_bitmap
                else None
            )


def paths_onward(rows: EdgeList) -> Iterator[tuple]:
    """Yield each node's weight and path count, given the block's incoming path counts. None indicates overflow."""
    out_edges = defaultdict(
        Counter,
        {node: Counter(dict(node_edges or ())) for node, _, _, node_edges in rows},
    )
    weights = Counter({node: weight or 0 for node, weight, _, _ in rows})
    incoming = Counter(
        {
            node: _TOO_MANY if None in (weight, paths) else int(paths)
            for node, weight, paths, _ in rows
        }
    )
    yield from (
        (node, weights[node], count)
        for node, count in _count_simple_paths(
            out_edges, weights, incoming, math.inf
        ).items()
    )


def _find_nearest_diamond(
    in_edges: EdgeCounts, end: int, taken: set[int]
) -> tuple[int, set[int], int] | None:
    """Find the nearest node with multiple paths to ``end`` that avoid the nodes in ``taken``.

    Return that node, the intermediate nodes and the number of paths, or None if there is no such node.
    """
    next_hop, queue = {}, [end]

    def trace_path(node: int) -> Iterator[int]:
        while node != end:
            yield node
            node = next_hop[node]

    for node in queue:
        for source, edge_count in in_edges[node].items():
            if source in taken:
                continue
            if source not in next_hop and edge_count == 1:
                next_hop[source] = node
                queue.append(source)
            elif source not in trace_path(node):
                return (
                    source,
                    {*trace_path(node), *trace_path(next_hop.get(source, end))},
                    edge_count + (source in next_hop),
                )
    return None


def _find_overflow_nodes(
    out_edges: EdgeCounts, in_edges: EdgeCounts, end: int
) -> set[int]:
    """Return nodes whose path counts provably overflow: those downstream of a long enough diamond chain leading to ``end``."""
    taken, chain, backtracks = {end}, [(end, set(), 1)], 0
    while chain[-1][2] < _TOO_MANY:
        head, inner_nodes, path_count = chain[-1]
        if diamond := _find_nearest_diamond(in_edges, head, taken):
            head, inner_nodes, branch_count = diamond
            taken |= {head, *inner_nodes}
            chain.append((head, inner_nodes, path_count * branch_count))
        elif len(chain) == 1 or (backtracks := backtracks + 1) > _MOST_RETREATS:
            return set()
        else:
            # Backtrack from a dead end. The head stays in ``taken`` so the next attempt picks a different one.
            taken -= chain.pop()[1]
    overflow_nodes, frontier = set(), {end}
    while frontier:
        overflow_nodes |= frontier
        frontier = {
            target
            for node in frontier
            for target in out_edges[node]
            if not (target in taken or target in overflow_nodes)
        }
    return overflow_nodes


def survey_cycle(steps: EdgeList, most_walks: int) -> Iterator[tuple]:
    """Yield a component's classification and, if it is ``WALKABLE``, the number of walks needed to enumerate it.

    Counting paths in a cycle takes exponential time, but proving that the count overflows does not. Two lower bounds
    are used. The first is the factorial of the minimum in-degree: a path traced backwards from any node starts with at
    least that many choices and loses at most one per edge. The second is the product of the branch counts along a
    chain of diamonds that share only their endpoints.
    """
    out_edges = defaultdict(Counter)
    in_edges = defaultdict(Counter)
    for source, target, edge_count in sorted(steps):
        out_edges[source][target] = in_edges[target][source] = edge_count
    end_counts, walks_used = _count_component_paths(
        dict.fromkeys(out_edges, 0), out_edges, most_walks
    )
    if end_counts is not None:
        yield WALKABLE, walks_used
        return
    unproven = (
        []
        if math.factorial(min(map(len, in_edges.values()))) >= _TOO_MANY
        else list(out_edges)
    )
    rng, failures = random.Random(0), 0
    while unproven and failures < _FAILED_PROOFS:
        end = rng.choice(unproven)
        overflow_nodes = _find_overflow_nodes(out_edges, in_edges, end)
        unproven, failures = [
            node for node in unproven if node not in overflow_nodes
        ], failures + (end not in overflow_nodes)
    yield TANGLED if unproven else COUNTLESS, 0


def _build_result_batches(
    keys: pa.RecordBatch, results: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the results as record batches of bounded size. Each result starts with its row index in ``keys``."""
    while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
        key_indices, *columns = zip(*chunk)
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, schema)
        ]
        yield pa.record_batch(
            [*keys.take(list(key_indices)).columns, *arrays],
            names=keys.schema.names + schema.names,
        )


def solve_batches(
    kernel: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a kernel on rows of (*keys, links) and yield batches of (*keys, *result) rows."""
    for batch in batches:
        lengths = batch["links"].value_lengths().to_pylist()
        edges = zip(
            *[field.to_pylist() for field in batch["links"].flatten().flatten()]
        )
        graphs = (list(islice(edges, length)) for length in lengths)
        results = (
            (key_index, *result)
            for key_index, graph in enumerate(graphs)
            for result in kernel(graph)
        )
        yield from _build_result_batches(batch.drop_columns("links"), results, schema)


def make_block_solver(
    kernel: Callable, fields: list[str], schema: pa.Schema
) -> Callable:
    """Build a function like ``solve_batches`` for a single group, whose rows hold the group keys and ``fields``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            keys = batch.drop_columns(fields)
            rows += zip(*(batch[name].to_pylist() for name in fields))
        yield from _build_result_batches(
            keys, ((0, *result) for result in kernel(rows)), schema
        )

    return solve
